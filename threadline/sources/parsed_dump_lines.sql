-- Non-blank dump lines with their kind, reject reason and cleaned columns of
-- both kinds (DuckDB dialect; dump_lines is a view of the dump-line table).
WITH routed AS (
    SELECT file, line, value,
           CASE WHEN contains(regexp_extract(file, '[^/]*$'), 'RS_') THEN 'submission'
                ELSE 'comment' END AS kind,
           CASE WHEN json_valid(value) THEN value END AS j
    FROM dump_lines
    WHERE NOT regexp_matches(value, '^\s*$')
),
typed AS (
    SELECT *,
        j IS NOT NULL AND json_type(j) = 'OBJECT' AS one_object,
        json_type(j, '$.id') AS t_id, json_type(j, '$.body') AS t_body,
        json_type(j, '$.link_id') AS t_link_id, json_type(j, '$.parent_id') AS t_parent_id,
        json_type(j, '$.subreddit') AS t_subreddit, json_type(j, '$.author') AS t_author,
        json_type(j, '$.score') AS t_score, json_type(j, '$.created_utc') AS t_created_utc,
        json_type(j, '$.author_created_utc') AS t_author_created_utc,
        json_type(j, '$.domain') AS t_domain,
        json_type(j, '$.is_original_content') AS t_is_original_content,
        json_type(j, '$.is_self') AS t_is_self, json_type(j, '$.name') AS t_name,
        json_type(j, '$.num_comments') AS t_num_comments,
        json_type(j, '$.num_crossposts') AS t_num_crossposts,
        json_type(j, '$.over_18') AS t_over_18, json_type(j, '$.pinned') AS t_pinned,
        json_type(j, '$.subreddit_id') AS t_subreddit_id,
        json_type(j, '$.subreddit_subscribers') AS t_subreddit_subscribers,
        json_type(j, '$.subreddit_type') AS t_subreddit_type,
        json_type(j, '$.thumbnail') AS t_thumbnail, json_type(j, '$.title') AS t_title,
        json_type(j, '$.total_awards_received') AS t_total_awards_received,
        json_type(j, '$.upvote_ratio') AS t_upvote_ratio, json_type(j, '$.url') AS t_url,
        json_type(j, '$.url_overridden_by_dest') AS t_url_overridden_by_dest,
        json_type(j, '$.view_count') AS t_view_count,
        json_extract_string(j, '$.created_utc') AS s_created_utc,
        json_extract_string(j, '$.author_created_utc') AS s_author_created_utc
    FROM routed
),
checked AS (
    SELECT *,
        coalesce(t_id IN ('VARCHAR', 'NULL'), true)
        AND coalesce(t_subreddit IN ('VARCHAR', 'NULL'), true)
        AND coalesce(t_author IN ('VARCHAR', 'NULL'), true)
        AND coalesce(t_score = 'NULL' OR (t_score IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(j, '$.score') AS BIGINT) IS NOT NULL), true)
        AND (kind <> 'comment' OR (
            coalesce(t_body IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_link_id IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_parent_id IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)))
        AND (kind <> 'submission' OR (
            coalesce(t_domain IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_is_original_content IN ('BOOLEAN', 'NULL'), true)
            AND coalesce(t_is_self IN ('BOOLEAN', 'NULL'), true)
            AND coalesce(t_name IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_num_comments = 'NULL' OR (t_num_comments IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(j, '$.num_comments') AS BIGINT) IS NOT NULL), true)
            AND coalesce(t_num_crossposts = 'NULL' OR (t_num_crossposts IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(j, '$.num_crossposts') AS BIGINT) IS NOT NULL), true)
            AND coalesce(t_over_18 IN ('BOOLEAN', 'NULL'), true)
            AND coalesce(t_pinned IN ('BOOLEAN', 'NULL'), true)
            AND coalesce(t_subreddit_id IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_subreddit_subscribers = 'NULL' OR (t_subreddit_subscribers IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(j, '$.subreddit_subscribers') AS BIGINT) IS NOT NULL), true)
            AND coalesce(t_subreddit_type IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_thumbnail IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_title IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_total_awards_received = 'NULL' OR (t_total_awards_received IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(j, '$.total_awards_received') AS BIGINT) IS NOT NULL), true)
            AND coalesce(t_upvote_ratio IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(t_url IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_url_overridden_by_dest IN ('VARCHAR', 'NULL'), true)
            AND coalesce(t_view_count = 'NULL' OR (t_view_count IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(j, '$.view_count') AS BIGINT) IS NOT NULL), true))) AS types_ok,
        (t_created_utc IS NULL OR t_created_utc = 'NULL'
         OR (t_created_utc = 'VARCHAR' AND s_created_utc = '')
         OR (t_created_utc IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             AND TRY_CAST(trunc(TRY_CAST(s_created_utc AS DECIMAL(38, 9))) AS BIGINT) IS NOT NULL))
        AND (kind <> 'submission' OR t_author_created_utc IS NULL OR t_author_created_utc = 'NULL'
         OR (t_author_created_utc = 'VARCHAR' AND s_author_created_utc = '')
         OR (t_author_created_utc IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             AND TRY_CAST(trunc(TRY_CAST(s_author_created_utc AS DECIMAL(38, 9))) AS BIGINT)
                 IS NOT NULL)) AS epochs_ok,
        coalesce(replace(json_extract_string(j, '$.id'), chr(0), ''), '') AS clean_id
    FROM typed
)
SELECT file, line, value, kind,
    CASE WHEN NOT one_object THEN 'malformed'
         WHEN NOT types_ok THEN 'wrong_type'
         WHEN NOT epochs_ok THEN 'bad_epoch'
         WHEN clean_id = '' THEN 'empty_id' END AS reason,
    clean_id AS id,
    coalesce(replace(json_extract_string(j, '$.body'), chr(0), ''), '') AS body,
    coalesce(replace(json_extract_string(j, '$.link_id'), chr(0), ''), '') AS link_id,
    coalesce(replace(CASE
        WHEN t_parent_id IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.parent_id')
        WHEN t_parent_id = 'DOUBLE' THEN rtrim(rtrim(CAST(TRY_CAST(
            json_extract_string(j, '$.parent_id') AS DECIMAL(38, 9)) AS VARCHAR), '0'), '.')
        ELSE json_extract_string(j, '$.parent_id') END, chr(0), ''), '') AS parent_id,
    coalesce(replace(json_extract_string(j, '$.subreddit'), chr(0), ''), '') AS subreddit,
    coalesce(replace(json_extract_string(j, '$.author'), chr(0), ''), '') AS author,
    coalesce(TRY_CAST(json_extract_string(j, '$.score') AS BIGINT), 0) AS score,
    CASE WHEN s_created_utc IS NULL OR s_created_utc = '' THEN 0
         ELSE TRY_CAST(trunc(TRY_CAST(s_created_utc AS DECIMAL(38, 9))) AS BIGINT) END
        AS created_utc,
    CASE WHEN s_author_created_utc IS NULL OR s_author_created_utc = '' THEN 0
         ELSE TRY_CAST(trunc(TRY_CAST(s_author_created_utc AS DECIMAL(38, 9))) AS BIGINT) END
        AS author_created_utc,
    coalesce(replace(json_extract_string(j, '$.domain'), chr(0), ''), '') AS domain,
    coalesce(TRY_CAST(json_extract_string(j, '$.is_original_content') AS BOOLEAN), false)
        AS is_original_content,
    coalesce(TRY_CAST(json_extract_string(j, '$.is_self') AS BOOLEAN), false) AS is_self,
    coalesce(replace(json_extract_string(j, '$.name'), chr(0), ''), '') AS name,
    coalesce(TRY_CAST(json_extract_string(j, '$.num_comments') AS BIGINT), 0) AS num_comments,
    coalesce(TRY_CAST(json_extract_string(j, '$.num_crossposts') AS BIGINT), 0)
        AS num_crossposts,
    coalesce(TRY_CAST(json_extract_string(j, '$.over_18') AS BOOLEAN), false) AS over18,
    coalesce(TRY_CAST(json_extract_string(j, '$.pinned') AS BOOLEAN), false) AS pinned,
    coalesce(replace(json_extract_string(j, '$.subreddit_id'), chr(0), ''), '') AS subreddit_id,
    coalesce(TRY_CAST(json_extract_string(j, '$.subreddit_subscribers') AS BIGINT), 0)
        AS subreddit_subscribers,
    coalesce(replace(json_extract_string(j, '$.subreddit_type'), chr(0), ''), '')
        AS subreddit_type,
    coalesce(replace(json_extract_string(j, '$.thumbnail'), chr(0), ''), '') AS thumbnail,
    coalesce(replace(json_extract_string(j, '$.title'), chr(0), ''), '') AS title,
    coalesce(TRY_CAST(json_extract_string(j, '$.total_awards_received') AS BIGINT), 0)
        AS total_awards_received,
    coalesce(TRY_CAST(json_extract_string(j, '$.upvote_ratio') AS DOUBLE), 0.0) AS upvote_ratio,
    coalesce(replace(json_extract_string(j, '$.url'), chr(0), ''), '') AS url,
    coalesce(replace(json_extract_string(j, '$.url_overridden_by_dest'), chr(0), ''), '')
        AS url_overridden_by_dest,
    coalesce(TRY_CAST(json_extract_string(j, '$.view_count') AS BIGINT), 0) AS view_count
FROM checked
