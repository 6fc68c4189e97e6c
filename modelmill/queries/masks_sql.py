"""DuckDB SQL equivalents of the mask queries."""

from modelmill.queries.images_sql import SAMPLES, VALID_IMAGES, interpolation_weights
from modelmill.queries.manifests_sql import ITEMS

_CLASSES = f"""{ITEMS},
mask_items AS (SELECT * FROM items WHERE dataset = 'image_mask'),
listed AS (
    SELECT line_id, ml_use, generate_subscripts(colours, 1) AS place, unnest(colours, recursive := true)
    FROM mask_items),
names AS (
    SELECT name, count(DISTINCT line_id) AS line_count
    FROM (SELECT name, line_id FROM listed WHERE ml_use = 'training' UNION ALL SELECT 'background', NULL)
    GROUP BY name),
classes AS (
    SELECT name AS class_name, (row_number() OVER (ORDER BY name <> 'background', name))::INT - 1 AS class_index,
           line_count
    FROM names)"""

_MASK_PIXELS = f"""{_CLASSES}, {VALID_IMAGES}, {SAMPLES},
mask_pixels AS (
    SELECT uri AS mask_uri, y, x, max(level) FILTER (channel = 0)::INT AS red,
           max(level) FILTER (channel = 1)::INT AS green, max(level) FILTER (channel = 2)::INT AS blue
    FROM samples WHERE uri IN (SELECT mask_uri FROM mask_items) GROUP BY uri, y, x)"""

_CLASS_PIXELS = f"""{_MASK_PIXELS},
palettes AS (
    SELECT line_id, class_index, min(place) AS first_place,
           arg_max(red, place) AS red, arg_max(green, place) AS green, arg_max(blue, place) AS blue
    FROM listed LEFT JOIN classes ON class_name = name GROUP BY line_id, name, class_index),
checked AS (
    SELECT line_id, ml_use, mask_items.uri, mask_uri, height, width,
           CASE WHEN images.uri IS NULL THEN 'missing_mask'
                WHEN line_id IN (SELECT line_id FROM palettes WHERE class_index IS NULL) THEN 'unknown_label'
                ELSE 'ok' END AS status
    FROM mask_items LEFT JOIN images ON images.uri = mask_uri),
class_of_pixel AS (
    SELECT line_id, y, x, coalesce(arg_max(class_index, first_place), 0) AS class_index
    FROM checked JOIN mask_pixels USING (mask_uri) LEFT JOIN palettes USING (line_id, red, green, blue)
    WHERE status = 'ok' GROUP BY line_id, y, x)"""

CLASS_VOCABULARY = f"WITH {_CLASSES} SELECT * FROM classes"

DISTINCT_COLOURS = f"""WITH {_MASK_PIXELS}
SELECT mask_uri, red, green, blue, count(*) AS pixels FROM mask_pixels GROUP BY ALL"""

CLASS_MASKS = f"""WITH {_CLASS_PIXELS},
masks AS (SELECT line_id, list(class_index ORDER BY y, x) AS class_mask FROM class_of_pixel GROUP BY line_id)
SELECT line_id, status, CASE status WHEN 'ok' THEN height END AS height,
       CASE status WHEN 'ok' THEN width END AS width, class_mask
FROM checked LEFT JOIN masks USING (line_id)"""

EXAMPLE_SUMMARIES = f"""WITH {_CLASS_PIXELS},
down AS (SELECT uri, source AS y, sum(share) / 128 AS share FROM {interpolation_weights("height", 128)} GROUP BY ALL),
across AS (SELECT uri, source AS x, sum(share) / 128 AS share FROM {interpolation_weights("width", 128)} GROUP BY ALL),
photos AS (
    SELECT uri, list(mean ORDER BY channel) AS means
    FROM (SELECT uri, channel, sum(level * down.share * across.share) / 255 AS mean
          FROM samples JOIN down USING (uri, y) JOIN across USING (uri, x) GROUP BY uri, channel)
    GROUP BY uri),
targets AS (SELECT line_id, height, width, unnest(range(128)) + 0.5 AS centre FROM checked WHERE status = 'ok'),
mask_rows AS (SELECT line_id, floor(centre * height / 128) AS y, count(*) AS uses FROM targets GROUP BY ALL),
mask_columns AS (SELECT line_id, floor(centre * width / 128) AS x, count(*) AS uses FROM targets GROUP BY ALL),
areas AS (
    SELECT line_id, map(list(class_index), list(area)) AS by_class
    FROM (SELECT line_id, class_index, sum(mask_rows.uses * mask_columns.uses)::BIGINT AS area
          FROM class_of_pixel JOIN mask_rows USING (line_id, y) JOIN mask_columns USING (line_id, x) GROUP BY ALL)
    GROUP BY line_id)
SELECT line_id, ml_use, means[1] AS mean_red, means[2] AS mean_green, means[3] AS mean_blue,
       list_transform(class_numbers, lambda n: coalesce(by_class[n], 0)) AS class_pixels
FROM (SELECT *, (SELECT list(class_index ORDER BY class_index) FROM classes) AS class_numbers FROM checked)
JOIN photos USING (uri) JOIN areas USING (line_id)"""
