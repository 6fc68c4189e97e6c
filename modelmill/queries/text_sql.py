"""DuckDB SQL equivalents of the text queries."""

from modelmill.queries.manifests_sql import ITEMS

_TOKENS = r"""regexp_extract_all(
    regexp_replace(translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[[:punct:]]', '', 'g'),
    '[^\t\n\v\f\r ]+')"""
_LABEL_INDEX = "list_position(['csharp', 'java', 'javascript', 'python'], label) - 1"

EXAMPLES = f"""{ITEMS},
examples AS (
    SELECT line_id, ml_use, uri, label, {_LABEL_INDEX} AS label_index, body, written_at, updated_at
    FROM items JOIN text_objects USING (uri)
    WHERE dataset = 'text_class' AND label_index IS NOT NULL AND body IS NOT NULL)"""

_VOCABULARY = f"""{EXAMPLES},
words AS (
    SELECT line_id, ml_use, label, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM (SELECT *, {_TOKENS} AS tokens FROM examples)),
vocabulary AS (
    SELECT token, 1 + (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS token_id, count(*) AS occurrences
    FROM words WHERE ml_use = 'training' GROUP BY token QUALIFY token_id < 10000)"""

TEXT_LINES = f"""WITH {EXAMPLES}
SELECT line_id, manifest_lines.ml_use,
       CASE WHEN items.uri IS NULL THEN 'malformed'
            WHEN items.label NOT IN ('csharp', 'java', 'javascript', 'python') THEN 'unknown_label'
            WHEN body IS NULL THEN 'missing_text' ELSE 'ok' END AS status,
       items.uri, body, label_index,
       CASE WHEN body IS NOT NULL THEN list_transform(range(4), lambda n: (n = label_index)::INT) END AS one_hot
FROM manifest_lines LEFT JOIN items USING (line_id) LEFT JOIN examples USING (line_id)
WHERE manifest_lines.dataset = 'text_class'"""

TOKEN_LISTS = f"""
SELECT uri, {_TOKENS} AS tokens, len(tokens)::INT AS token_count FROM text_objects WHERE body IS NOT NULL"""

VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

TOKEN_IDS = f"""WITH {_VOCABULARY},
slots AS (SELECT line_id, ml_use, label_index, unnest(range(1, 251)) AS place FROM examples),
encoded AS (SELECT line_id, place, coalesce(token_id, 1) AS token_id FROM words LEFT JOIN vocabulary USING (token))
SELECT line_id, ml_use, label_index, list(coalesce(token_id, 0) ORDER BY place) AS token_ids
FROM slots LEFT JOIN encoded USING (line_id, place) GROUP BY line_id, ml_use, label_index"""

CLASS_TOKEN_COUNTS = f"""WITH {_VOCABULARY}
SELECT label, coalesce(vocabulary.token, '[UNK]') AS token, count(*) AS occurrences, count(DISTINCT line_id) AS examples
FROM words LEFT JOIN vocabulary ON vocabulary.token = words.token WHERE ml_use = 'training' GROUP BY 1, 2"""
