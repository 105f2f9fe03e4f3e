-- Views that the statements beside this file have in common.
WITH
-- Spark's 181 default English stop words.
stop_words AS (
    SELECT unnest([
        'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
        'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
        'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
        'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
        'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
        'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by',
        'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before',
        'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over',
        'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why',
        'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no',
        'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will',
        'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll',
        'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re',
        'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve',
        'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t',
        'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t',
        'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s',
        'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s',
        'would'
    ]) AS word
),
topic_terms AS (
    SELECT unnest(['russia', 'putin', 'nato', 'war', 'ukraine']) AS term
),
message_texts AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
),
responses AS (
    SELECT *,
        archive_year * 100 + archive_month AS year_month,
        CASE WHEN body IS NULL THEN 'missing'
             WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
             WHEN try(json_type(body, '$.response.docs')) = 'ARRAY' THEN 'ok'
             ELSE 'no_docs' END AS status
    FROM (SELECT 'archive' AS origin, * FROM archive_responses
          UNION ALL BY NAME
          SELECT 'poll' AS origin, * FROM poll_snapshots)
),
response_docs AS (
    SELECT * EXCLUDE (body, status, docs),
        (generate_subscripts(docs, 1) - 1)::INT AS doc_index,
        coalesce(unnest(docs), 'null'::JSON) AS doc
    FROM (SELECT *, try(json_extract(body, '$.response.docs[*]')) AS docs FROM responses)
    WHERE status = 'ok'
),
wire_articles AS (
    SELECT *,
        doc ->> '_id' AS _id,
        doc ->> 'abstract' AS abstract,
        doc ->> 'web_url' AS web_url,
        doc ->> 'lead_paragraph' AS lead_paragraph,
        doc ->> 'source' AS source,
        doc ->> '$.headline.main' AS head_main,
        CASE WHEN json_type(doc, '$.keywords') = 'ARRAY'
             THEN json_extract_string(doc, '$.keywords[*]')
                  .list_transform(lambda k: json_extract_string(k, 'value')) END AS keyword_values,
        doc ->> 'pub_date' AS pub_date_text,
        CASE WHEN regexp_full_match(pub_date_text, '\d{4}-\d\d-\d\dT[\d:.]+')
             THEN try_cast(pub_date_text || 'Z' AS TIMESTAMPTZ)
             WHEN regexp_matches(pub_date_text, '^\d{4}-\d\d-\d\dT')
             THEN try_cast(pub_date_text AS TIMESTAMPTZ) END AS pub_date,
        doc ->> 'section_name' AS section_name,
        doc ->> 'subsection_name' AS subsection_name,
        doc ->> 'type_of_material' AS type_of_material
    FROM (SELECT 'log' AS origin, * EXCLUDE (text) FROM message_texts
          UNION ALL BY NAME
          SELECT * FROM response_docs)
    WHERE json_type(doc) = 'OBJECT'
),
-- Articles of every origin; the next two views add each pair's tokens and the row's score.
text_rows AS (
    SELECT *,
        lower(concat(abstract, ' ', lead_paragraph, ' ', head_main)) AS text,
        coalesce(len(keyword_values), 0) AS n_keywords
    FROM (SELECT 'table' AS origin, *, row_number() OVER () AS row_no,
              headline['main'] AS head_main,
              list_transform(keywords, lambda k: k.value) AS keyword_values
          FROM articles
          UNION ALL BY NAME
          SELECT * FROM wire_articles)
),
tokenized_rows AS (
    SELECT *, list_transform(
        keyword_values, lambda v: regexp_extract_all(concat(text, ' ', lower(v)), '[^\t-\r ]+')
    ) AS pair_tokens
    FROM text_rows
),
all_rows AS (
    SELECT *, ((200 * hits + 5 * n_keywords) // (10 * nullif(n_keywords, 0))) / 100 AS relativity
    FROM (
        SELECT *, list_sum(list_transform(pair_tokens, lambda tokens:
            len(list_intersect(tokens, ['russia', 'putin', 'nato', 'war', 'ukraine']))
        ))::BIGINT AS hits
        FROM tokenized_rows
    )
),
article_rows AS (
    SELECT * FROM all_rows WHERE origin = 'table'
),
archive_rows AS (
    SELECT * FROM all_rows WHERE origin = 'archive'
),
message_rows AS (
    SELECT *, date_trunc('month', appended_at AT TIME ZONE 'UTC')::DATE AS batch_month
    FROM all_rows WHERE origin = 'log'
),
poll_rows AS (
    SELECT *, (epoch_us(polled_at) - epoch_us(pub_date)) / 1e6 AS age_seconds
    FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(
            pub_date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)'
        ) THEN pub_date END AS pub_date)
        FROM all_rows WHERE origin = 'poll'
    )
),
parsed_messages AS (
    SELECT m.partition_no, m.msg_offset, a.* EXCLUDE (partition_no, msg_offset),
        CASE WHEN coalesce(octet_length(m.value), 0) = 0 THEN 'empty'
             WHEN a.doc IS NULL THEN 'corrupt'
             WHEN json_type(a.doc, '$.headline') NOT IN ('OBJECT', 'NULL')
               OR json_type(a.doc, '$.keywords') NOT IN ('ARRAY', 'NULL')
               OR list_has_any(json_type(a.doc, '$.keywords[*].rank'),
                               ['VARCHAR', 'DOUBLE', 'BOOLEAN', 'ARRAY', 'OBJECT'])
               OR (pub_date_text IS NOT NULL AND pub_date IS NULL) THEN 'mistyped'
             ELSE 'ok' END AS status
    FROM topic_messages m LEFT JOIN message_rows a USING (partition_no, msg_offset)
),
encoded_articles AS (
    SELECT *, to_json(wire)::VARCHAR AS value
    FROM (
        SELECT * REPLACE (
            strftime(pub_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+0000') AS pub_date
        )
        FROM articles
    ) AS wire
),
article_pairs AS (
    SELECT * EXCLUDE (pair_tokens),
        (generate_subscripts(keyword_values, 1) - 1)::INT AS keyword_index,
        unnest(keyword_values) AS keyword_value,
        unnest(pair_tokens) AS tokens
    FROM article_rows
),
-- Scorable messages with the watermark of their monthly batch, and the one after the last batch.
watermarked_messages AS (
    WITH timed AS (
        SELECT *, date_trunc('second', pub_date) AS event_time
        FROM message_rows WHERE n_keywords > 0
    )
    SELECT *,
        max(event_time) OVER (
            ORDER BY batch_month RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) - INTERVAL 60 SECONDS AS watermark,
        max(event_time) OVER () - INTERVAL 60 SECONDS AS final_watermark
    FROM timed
),
-- What a backfill and the polls publish, as far as a single batch finishes it.
relayed_rows AS (
    SELECT * REPLACE ('relay' AS origin, NULL AS polled_at, NULL AS poll_id)
    FROM (SELECT * FROM archive_rows WHERE year_month BETWEEN 202201 AND 202203
          UNION ALL BY NAME
          SELECT * FROM poll_rows WHERE age_seconds <= 1800)
    WHERE n_keywords > 0
    QUALIFY date_trunc('second', pub_date)
        <= date_trunc('second', max(pub_date) OVER ()) - INTERVAL 60 SECONDS
),
-- Copies merged into versions, for each way in which articles get scored.
scored_versions AS (
    SELECT origin, polled_at, poll_id, _id, abstract, lead_paragraph, head_main, pub_date,
        date_trunc('second', pub_date) AS "timestamp",
        flatten(list_sort(list(list_filter(keyword_values, lambda v: v IS NOT NULL)))) AS keywords,
        ((200 * sum(hits) + 5 * sum(n_keywords)) // (10 * sum(n_keywords))) / 100 AS relativity
    FROM (SELECT * FROM article_rows
          UNION ALL BY NAME
          SELECT * FROM archive_rows WHERE year_month BETWEEN 202201 AND 202203
          UNION ALL BY NAME
          SELECT * FROM poll_rows WHERE age_seconds <= 1800
          UNION ALL BY NAME
          SELECT * FROM relayed_rows
          UNION ALL BY NAME
          SELECT * FROM watermarked_messages
          WHERE event_time <= final_watermark AND (watermark IS NULL OR event_time > watermark)
          UNION ALL BY NAME
          SELECT * REPLACE ('recovery' AS origin) FROM watermarked_messages
          WHERE event_time IS NULL OR event_time <= watermark)
    WHERE n_keywords > 0
    GROUP BY origin, polled_at, poll_id, _id, abstract, lead_paragraph, head_main, pub_date
),
stored_documents AS (
    SELECT * EXCLUDE (polled_at, poll_id) FROM scored_versions
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, _id
        ORDER BY polled_at DESC, poll_id DESC, pub_date DESC, abstract DESC, lead_paragraph DESC,
                 head_main DESC
    ) = 1
),
-- The message that each monthly batch writes for an article, numbered per article.
batch_writes AS (
    SELECT *,
        row_number() OVER (PARTITION BY _id ORDER BY batch_month) AS write_no,
        count(*) OVER (PARTITION BY _id) AS writes
    FROM (
        SELECT * FROM message_rows
        WHERE _id IS NOT NULL AND n_keywords > 0
        QUALIFY row_number() OVER (
            PARTITION BY _id, batch_month
            ORDER BY pub_date DESC, abstract DESC, lead_paragraph DESC, head_main DESC,
                     relativity DESC
        ) = 1
    )
),
deciding_events AS (
    SELECT * FROM collection_changes
    WHERE article_id IS NOT NULL AND operation_type IN ('insert', 'replace', 'delete')
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY change_id DESC) = 1
),
current_articles AS (
    SELECT * FROM article_rows
    WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY pub_date DESC, abstract DESC, lead_paragraph DESC, head_main DESC
    ) = 1
),
best_scores AS (
    SELECT _id, min(pub_date) AS pub_date, max(relativity) AS relativity
    FROM article_rows WHERE _id IS NOT NULL
    GROUP BY _id HAVING max(relativity) IS NOT NULL
),
article_tags AS (
    SELECT DISTINCT * FROM (SELECT _id, unnest(keywords).value AS keyword FROM articles)
    WHERE _id IS NOT NULL AND keyword <> ''
),
article_words AS (
    SELECT DISTINCT _id, unnest(regexp_extract_all(text, '\w+')) AS word
    FROM article_rows WHERE _id IS NOT NULL
),
token_postings AS (
    SELECT token, _id, count(*) AS hits, any_value(n_pairs) AS n_keywords
    FROM (
        SELECT _id, unnest(list_distinct(tokens)) AS token, n_pairs
        FROM (
            SELECT _id, tokens, count(*) OVER version AS n_pairs
            FROM article_pairs WHERE _id IS NOT NULL
            WINDOW version AS (
                PARTITION BY _id
                ORDER BY pub_date DESC, abstract DESC, lead_paragraph DESC, head_main DESC
            )
            QUALIFY rank() OVER version = 1
        )
    )
    WHERE token NOT IN (FROM stop_words)
    GROUP BY token, _id
),
keyword_mentions AS (
    SELECT * FROM (
        SELECT appended_at, unnest(list_distinct(keyword_values)) AS keyword FROM message_rows
    )
    WHERE keyword <> ''
),
clean_watchlists AS (
    SELECT * FROM (
        SELECT watchlist_id, coalesce(threshold, 0) AS threshold,
            list_distinct([trim(lower(t), ' ') FOR t IN terms IF trim(t, ' ') <> '']) AS terms
        FROM watchlists
    )
    WHERE len(terms) > 0
),
watchlist_terms AS (
    SELECT watchlist_id, threshold, len(terms) AS n_terms, unnest(terms) AS term
    FROM clean_watchlists
)
