"""Raw dump files: zstd windows, TSV round trip, and a restarted stream that
ends like one batch load."""

import contextlib
import io
import json
import os
from unittest.mock import MagicMock

import pytest
import zstandard
from threadline.session import checkpoint_dir


def _write(path, lines, window_log=None, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = b"".join(x.encode("utf-8") + b"\n" for x in lines)
    with open(path, "wb") as raw:
        if window_log:
            params = zstandard.ZstdCompressionParameters.from_level(3, window_log=window_log)
            with zstandard.ZstdCompressor(compression_params=params).stream_writer(
                    raw, closefd=False) as w:
                w.write(data)
        else:
            raw.write(data)
    if mtime:
        os.utime(path, (mtime, mtime))


def _records(prefix, n):
    # Made-up comment records.
    return [json.dumps({"id": f"{prefix}{i % 7}", "body": f"text {i}", "score": i,
                        "subreddit": f"s{i % 3}"}) for i in range(n)]


def test_a_cluster_session_needs_a_shared_checkpoint_folder():
    session = MagicMock()
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.getConf.return_value.get.return_value = None
    session.conf.get.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
