"""DuckDB SQL equivalents of the patch queries."""

from modelmill.functions.legend import LEGEND

_LEGEND_ROWS = ", ".join(
    str((class_index, *entry)) for class_index, entry in enumerate(LEGEND.items())
)

_PATCHES = f"""
legend(class_no, name, colour) AS (VALUES {_LEGEND_ROWS}),
checked AS (
    SELECT *, side::BIGINT * side AS area,
           CASE WHEN side < 1 OR len(list_filter([r, g, b, label_1, label_2], lambda plane: len(plane) = area)) < 5
                THEN 'wrong_shape'
                WHEN len(list_filter(flatten([r, g, b, label_1, label_2]), lambda v: isfinite(v))) < 5 * area::HUGEINT
                THEN 'bad_values' ELSE 'sound' END AS condition
    FROM patch_records),
patches AS (SELECT * FROM checked WHERE condition = 'sound'),
labellings AS (SELECT *, unnest([1, 2]) AS annotator, unnest([label_1, label_2]) AS mask FROM patches)"""

COLOURISED = f"""{_PATCHES},
painted_pixels AS (
    SELECT patch_id, annotator, written_at, place, class_no, name, coalesce(colour, '000000') AS colour
    FROM (SELECT patch_id, annotator, written_at, generate_subscripts(mask, 1) AS place, unnest(mask) AS label
          FROM labellings)
    LEFT JOIN legend ON class_no = label),
checksums AS (
    SELECT patch_id, annotator, written_at, md5(unhex(string_agg(colour, '' ORDER BY place))) AS mask_md5
    FROM painted_pixels GROUP BY ALL)"""

FILE_SUMMARY = f"""WITH {_PATCHES}
SELECT source_file, count(*) AS patches,
       count(*) FILTER (condition = 'wrong_shape') AS wrong_shape,
       count(*) FILTER (condition = 'bad_values') AS bad_values,
       count(*) FILTER (condition = 'sound') AS sound,
       coalesce(sum(area) FILTER (condition = 'sound'), 0)::BIGINT AS sound_pixels
FROM checked GROUP BY source_file"""

TRAINING_EXAMPLES = f"""WITH {_PATCHES}
SELECT patch_id, annotator, side,
       flatten(list_transform(list_zip(r, g, b), lambda pixel: [pixel[1], pixel[2], pixel[3]])) AS image, mask
FROM labellings"""

PIXEL_ROWS = f"""WITH {_PATCHES}
SELECT patch_id, (place // side)::INT AS y, (place % side)::INT AS x, r, g, b, label_1, label_2
FROM (SELECT patch_id, side, unnest(range(len(r))) AS place, unnest(r) AS r, unnest(g) AS g, unnest(b) AS b,
             unnest(label_1) AS label_1, unnest(label_2) AS label_2
      FROM patches)"""

FIRST_EXAMPLE = f"""WITH {_PATCHES}
SELECT patch_id, annotator, source_file, [side, side, 3] AS image_shape, [side, side, 1] AS mask_shape
FROM labellings ORDER BY patch_id, annotator LIMIT 1"""

ANNOTATOR_CONFUSION = f"""WITH {_PATCHES},
counts AS (
    SELECT trunc(label_1) AS class_1, trunc(label_2) AS class_2, count(*) AS pixels
    FROM (SELECT unnest(label_1) AS label_1, unnest(label_2) AS label_2 FROM patches) GROUP BY ALL)
SELECT one.class_no AS class_1, two.class_no AS class_2, one.name AS name_1, two.name AS name_2,
       coalesce((SELECT pixels FROM counts WHERE class_1 = one.class_no AND class_2 = two.class_no), 0) AS pixels
FROM legend AS one, legend AS two"""

COLOURISED_MASKS = f"""WITH {COLOURISED},
masks AS (
    SELECT patch_id, annotator,
           flatten(list(['0x' || colour[1:2], '0x' || colour[3:4], '0x' || colour[5:6]] ORDER BY place)) AS bytes,
           coalesce(list_sort(list(DISTINCT (class_no, name)) FILTER (class_no IS NOT NULL)), []) AS used
    FROM painted_pixels GROUP BY patch_id, annotator)
SELECT patch_id, annotator, bytes::SMALLINT[] AS painted,
       list_transform(used, lambda entry: entry[1]) AS class_numbers,
       list_transform(used, lambda entry: entry[2]) AS class_names
FROM masks"""

DUPLICATE_MASKS = f"""WITH {COLOURISED}
SELECT patch_id, annotator, mask_md5, first(patch_id) OVER equals AS first_patch_id,
       first(annotator) OVER equals AS first_annotator, count(*) OVER (PARTITION BY mask_md5) AS copies
FROM checksums WINDOW equals AS (PARTITION BY mask_md5 ORDER BY patch_id, annotator)
QUALIFY row_number() OVER equals > 1"""
