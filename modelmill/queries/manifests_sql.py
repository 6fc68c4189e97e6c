"""DuckDB SQL reference implementations of the manifest queries."""

from modelmill.queries.images_sql import VALID_IMAGES
from modelmill.queries.json_sql import document, as_list, every, as_double, as_string

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'
_CSV_CELLS = f"""
CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:{_CSV_FIELD}),)*') THEN list_transform(
    regexp_extract_all(raw_line || ',', '({_CSV_FIELD}),', 1),
    lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END) END"""
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_IS_VALID_BOX = """
    b.label <> '' AND 0 <= b.x_min AND b.x_min < b.x_max AND b.x_max <= 1
    AND 0 <= b.y_min AND b.y_min < b.y_max AND b.y_max <= 1"""
_IS_VALID_COLOUR = "c.name <> '' AND c.red BETWEEN 0 AND 1 AND c.green BETWEEN 0 AND 1 AND c.blue BETWEEN 0 AND 1"

# The `items` CTE contains the well-formed lines from all datasets.
ITEMS = f"""
split_lines AS MATERIALIZED (
    SELECT *, CASE WHEN ends_with(source_file, '.csv') THEN {_CSV_CELLS} END AS cells,
           CASE WHEN NOT ends_with(source_file, '.csv') THEN {document("raw_line")} END AS doc
    FROM manifest_lines),
csv_items AS (
    SELECT line_id, cells[1] AS uri, cells[2] AS label,
           [{{label: cells[2], x_min: n[3], y_min: n[4], x_max: n[5], y_max: n[6]}}] AS boxes
    FROM (SELECT *, list_transform(cells, lambda cell:
              CASE WHEN regexp_full_match(cell, '{_DECIMAL}') THEN try_cast(cell AS DOUBLE) END) AS n
          FROM split_lines)
    WHERE len(cells) = CASE dataset WHEN 'image_class' THEN 2 WHEN 'text_class' THEN 2 WHEN 'image_box' THEN 6 END),
json_items AS (
    SELECT line_id,
           CASE dataset WHEN 'text_class' THEN {as_string("doc->'textContent'")}
                        ELSE {as_string("doc->'imageGcsUri'")} END AS uri,
           {as_string("doc->'$.classificationAnnotations[0].displayName'")} AS label,
           list_transform({as_list("doc->'boundingBoxAnnotations'")}, lambda box: {{
               label: {as_string("box->'displayName'")},
               x_min: {as_double("box->'xMin'")}, y_min: {as_double("box->'yMin'")},
               x_max: {as_double("box->'xMax'")}, y_max: {as_double("box->'yMax'")}}}) AS boxes,
           {as_string("mask->'categoryMaskGcsUri'")} AS mask_uri,
           list_transform({as_list("mask->'annotationSpecColors'")}, lambda spec: {{
               name: {as_string("spec->'displayName'")},
               red: {as_double("spec->'$.color.red'")},
               green: {as_double("spec->'$.color.green'")},
               blue: {as_double("spec->'$.color.blue'")}}}) AS shares
    FROM (SELECT *, CASE WHEN json_type(doc->'maskAnnotation') <> 'NULL' THEN doc->'maskAnnotation'
                         ELSE doc->'segmentationAnnotation' END AS mask
          FROM split_lines WHERE doc IS NOT NULL)),
parsed AS MATERIALIZED (FROM csv_items UNION ALL BY NAME FROM json_items),
items AS MATERIALIZED (
    SELECT *, list_transform(shares, lambda c: {{
               name: c.name,
               red: floor(c.red * 255)::INT, green: floor(c.green * 255)::INT, blue: floor(c.blue * 255)::INT
           }}) AS colours
    FROM manifest_lines JOIN parsed USING (line_id)
    WHERE uri <> '' AND CASE
        WHEN dataset IN ('image_class', 'text_class') THEN label <> ''
        WHEN dataset = 'image_box' THEN {every("boxes", "b", _IS_VALID_BOX)}
        WHEN dataset = 'image_mask' THEN mask_uri <> '' AND {every("shares", "c", _IS_VALID_COLOUR)} END)"""

IMAGE_CLASS_LINES = f"""WITH {ITEMS}, {VALID_IMAGES},
checked AS (
    SELECT line_id, items.uri, label,
           list_position(['daisy', 'dandelion', 'roses', 'sunflowers', 'tulips'], label) - 1 AS class_no,
           CASE WHEN items.uri IS NULL THEN 'malformed' WHEN class_no IS NULL THEN 'unknown_label'
                WHEN images.uri IS NULL THEN 'missing_image' ELSE 'ok' END AS status
    FROM manifest_lines LEFT JOIN items USING (line_id) LEFT JOIN images ON images.uri = items.uri
    WHERE manifest_lines.dataset = 'image_class')
SELECT line_id, status, uri AS image_uri, label,
       CASE status WHEN 'ok' THEN class_no END AS label_index,
       CASE status WHEN 'ok' THEN list_transform(range(5), lambda n: (n = class_no)::INT) END AS one_hot
FROM checked"""

BOXES = f"""WITH {ITEMS}, {VALID_IMAGES},
listed AS (
    SELECT line_id, uri, generate_subscripts(boxes, 1) - 1 AS box_no, unnest(boxes) AS box
    FROM items WHERE dataset = 'image_box'
    UNION ALL
    SELECT line_id, uri, -1, NULL FROM items WHERE dataset = 'image_box' AND len(boxes) = 0)
SELECT line_id, box_no::INT AS box_no, uri AS image_uri, box.label, box.x_min, box.y_min, box.x_max, box.y_max,
       uri IN (SELECT uri FROM images) AS has_image
FROM listed"""

MASK_ITEMS = f"""WITH {ITEMS}
SELECT line_id, ml_use, uri AS image_uri, mask_uri, colours FROM items WHERE dataset = 'image_mask'"""

SPLIT_SIZES = f"""WITH {ITEMS}
SELECT dataset, ml_use, count(*) AS item_count, count(DISTINCT source_file) AS file_count,
       floor(count(*) / 16)::BIGINT AS steps_per_epoch, ceil(count(*) / 16)::BIGINT AS batches
FROM items GROUP BY dataset, ml_use"""

FIRST_LINES = """
SELECT source_file, line_id, line_no, dataset, ml_use, raw_line FROM manifest_lines
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no, line_id) = 1"""
