-- Reference result of the annotation_queue job, in DuckDB SQL over the input tables
-- registered as views under their own names.
WITH cur AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id
            ORDER BY ingested_at DESC, edited_at DESC NULLS LAST,
                text NULLS FIRST, channel_id, parent_id NULLS FIRST, author_handle NULLS FIRST,
                platform, lang NULLS FIRST, created_at NULLS FIRST, likes NULLS FIRST,
                shares NULLS FIRST) AS _rn
        FROM posts)
    WHERE _rn = 1),
ann AS (
    SELECT DISTINCT annotation_id, post_id, annotator_id, lower(trim(label)) AS label, labelled_at
    FROM annotations
    WHERE lower(trim(label)) IN ('negative', 'neutral', 'positive')),
latest AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id, annotator_id
            ORDER BY labelled_at DESC, annotation_id DESC) AS _rn
        FROM ann)
    WHERE _rn = 1),
votes AS (SELECT post_id, label, count(*) AS n FROM latest GROUP BY post_id, label),
tops AS (SELECT post_id, sum(n) AS n_annotators, max(n) AS top FROM votes GROUP BY post_id),
resolved AS (
    SELECT v.post_id, any_value(v.label) AS label, any_value(t.n_annotators) AS n_annotators,
        any_value(v.n) AS n_agree
    FROM votes v JOIN tops t ON v.post_id = t.post_id AND v.n = t.top
    GROUP BY v.post_id
    HAVING count(*) = 1),
labelled AS (SELECT c.post_id, c.text, r.label FROM cur c JOIN resolved r USING (post_id)),
labelled_n1 AS (
    SELECT *, regexp_replace(regexp_replace(replace(lower(text), '’', ''''),
        '(?:https?://|www\.)\S+', ' ', 'g'), '(?:^|\s)\S*@\S+', ' ', 'g') AS _n1
    FROM labelled),
labelled_n2 AS (SELECT *, string_split(_n1, '') AS _ch FROM labelled_n1),
labelled_norm AS (
    SELECT * EXCLUDE (_n1, _ch),
        trim(regexp_replace(array_to_string(list_filter(_ch, lambda x, i: NOT (
            i > 3 AND x = _ch[i - 1] AND x = _ch[i - 2] AND x = _ch[i - 3]
            AND regexp_matches(x, '^\p{L}$'))), ''), '\s+', ' ', 'g')) AS norm_text
    FROM labelled_n2),
content AS (
    SELECT post_id, text, label, array_to_string(coalesce(regexp_extract_all(norm_text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:[''-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*'), []::VARCHAR[]), ' ') AS content
    FROM labelled_norm),
groups AS (
    SELECT content, min(post_id) AS post_id, count(*) AS n_copies
    FROM content WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT label) = 1),
dedup AS (
    SELECT c.post_id, c.text, c.content, c.label, g.n_copies
    FROM content c JOIN groups g USING (post_id)),
split AS (
    SELECT *, ('0x' || substr(md5('42:' || content), 1, 8))::BIGINT AS h,
        CASE WHEN h % 100 < 70 THEN 'train' WHEN h % 100 < 85 THEN 'validation' ELSE 'test' END
            AS split,
        CAST((h // 100) % 5 AS INTEGER) AS fold
    FROM dedup),
train AS (SELECT post_id, string_split(content, ' ') AS tokens FROM split WHERE split = 'train'),
n_train AS (SELECT count(*) AS n FROM train),
df AS (
    SELECT term, count(*) AS doc_freq
    FROM (SELECT DISTINCT post_id, unnest(tokens) AS term FROM train)
    GROUP BY term HAVING count(*) >= 5),
vocab AS (
    SELECT term, CAST(row_number() OVER (ORDER BY doc_freq DESC, term) - 1 AS INTEGER) AS term_id,
        CAST(doc_freq AS BIGINT) AS doc_freq, ln((n_train.n + 1) / (doc_freq + 1)) AS idf
    FROM df, n_train
    QUALIFY term_id < 262144),
counts AS (
    SELECT post_id, term_id, CAST(count(*) AS BIGINT) AS tf
    FROM (SELECT post_id, unnest(string_split(content, ' ')) AS term FROM split) t
    JOIN vocab USING (term)
    GROUP BY post_id, term_id),
enc AS (
    SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
    FROM (SELECT DISTINCT label FROM split WHERE split = 'train')),
class_docs AS (SELECT label, count(*) AS n_c FROM split WHERE split = 'train' GROUP BY label),
per_term AS (
    SELECT s.label, c.term_id, sum(c.tf) AS count_ct
    FROM counts c JOIN split s USING (post_id) WHERE s.split = 'train'
    GROUP BY s.label, c.term_id),
class_tokens AS (
    SELECT e.label, coalesce(sum(p.count_ct), 0) AS tokens_c
    FROM enc e LEFT JOIN per_term p USING (label) GROUP BY e.label),
nb AS (
    SELECT e.label, v.term, v.term_id,
        ln((d.n_c + 1.0) / ((SELECT sum(n_c) FROM class_docs) + (SELECT count(*) FROM enc)))
            AS log_prior,
        ln((coalesce(p.count_ct, 0) + 1.0) / (t.tokens_c + (SELECT count(*) FROM vocab)))
            AS log_likelihood
    FROM enc e CROSS JOIN vocab v
    JOIN class_docs d ON d.label = e.label
    JOIN class_tokens t ON t.label = e.label
    LEFT JOIN per_term p ON p.label = e.label AND p.term_id = v.term_id),
cur_n1 AS (
    SELECT *, regexp_replace(regexp_replace(replace(lower(text), '’', ''''),
        '(?:https?://|www\.)\S+', ' ', 'g'), '(?:^|\s)\S*@\S+', ' ', 'g') AS _n1
    FROM cur),
cur_n2 AS (SELECT *, string_split(_n1, '') AS _ch FROM cur_n1),
cur_norm AS (
    SELECT * EXCLUDE (_n1, _ch),
        trim(regexp_replace(array_to_string(list_filter(_ch, lambda x, i: NOT (
            i > 3 AND x = _ch[i - 1] AND x = _ch[i - 2] AND x = _ch[i - 3]
            AND regexp_matches(x, '^\p{L}$'))), ''), '\s+', ' ', 'g')) AS norm_text
    FROM cur_n2),
docs AS (
    SELECT post_id AS doc, CAST(coalesce(created_at, ingested_at) AS DATE) AS post_date,
        coalesce(regexp_extract_all(norm_text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:[''-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*'), []::VARCHAR[]) AS tokens
    FROM cur_norm),
doc_terms AS (
    SELECT d.doc, v.term_id, count(*) AS tf
    FROM (SELECT doc, unnest(tokens) AS term FROM docs) d JOIN vocab v USING (term)
    GROUP BY d.doc, v.term_id),
priors AS (SELECT DISTINCT label, log_prior FROM nb),
term_scores AS (
    SELECT dt.doc, nb.label, sum(dt.tf * nb.log_likelihood) AS ll
    FROM doc_terms dt JOIN nb USING (term_id) GROUP BY dt.doc, nb.label),
raw AS (
    SELECT d.doc, pr.label, pr.log_prior + coalesce(ts.ll, 0) AS s
    FROM docs d CROSS JOIN priors pr
    LEFT JOIN term_scores ts ON ts.doc = d.doc AND ts.label = pr.label),
shifted AS (SELECT doc, label, exp(s - max(s) OVER (PARTITION BY doc)) AS e FROM raw),
scored AS (SELECT doc, label, e / sum(e) OVER (PARTITION BY doc) AS p FROM shifted),
best AS (
    SELECT doc, label AS predicted, p AS score FROM scored
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(p, 6) DESC, label) = 1),
pred AS (
    SELECT d.doc AS post_id, b.predicted, b.score, d.post_date, d.tokens
    FROM docs d JOIN best b USING (doc)),
kw AS (
    SELECT DISTINCT topic, lower(trim(keyword)) AS keyword FROM topic_keywords
    WHERE lower(trim(keyword)) <> ''),
hits AS (
    SELECT DISTINCT w.post_id, kw.topic
    FROM (SELECT DISTINCT post_id, unnest(tokens) AS keyword FROM pred) w JOIN kw USING (keyword)),
tagged AS (
    SELECT post_id, topic FROM hits
    UNION ALL
    SELECT post_id, 'other' FROM pred WHERE post_id NOT IN (SELECT post_id FROM hits)),
tp AS (SELECT t.topic, p.* FROM tagged t JOIN pred p USING (post_id)),
pool AS (
    SELECT * FROM tp
    WHERE len(tokens) > 0 AND post_id NOT IN (SELECT post_id FROM annotations))
SELECT topic, post_id, score,
    CAST(row_number() OVER (PARTITION BY topic ORDER BY score, post_id) AS INTEGER) AS rank
FROM pool QUALIFY rank <= 100
