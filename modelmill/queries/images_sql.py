"""DuckDB SQL reference implementations of the image queries."""

VALID_IMAGES = """
images AS (
    SELECT * FROM image_objects
    WHERE height >= 1 AND width >= 1 AND len(pixels) = 3 * height::HUGEINT * width
      AND list_count(pixels) = len(pixels) AND list_min(pixels) >= 0 AND list_max(pixels) <= 255)"""

SAMPLES = """
samples AS (
    SELECT uri, place // 3 // width AS y, place // 3 % width AS x, place % 3 AS channel, level
    FROM (SELECT uri, width, generate_subscripts(pixels, 1) - 1 AS place, unnest(pixels) AS level FROM images))"""


def interpolation_weights(axis: str, size: int) -> str:
    """Build a subquery of the two `source` indices and weights (`share`) per image and `target` index on `axis`."""
    return f"""(
    SELECT uri, target, unnest([floor(at_index), ceil(at_index)])::BIGINT AS source,
           unnest([1 - at_index % 1, at_index % 1]) AS share
    FROM (SELECT *, least(greatest((target + 0.5::DOUBLE) * n / {size} - 0.5, 0), n - 1) AS at_index
          FROM (SELECT uri, {axis} AS n, unnest(range({size})) AS target FROM images)))"""


SCALED_IMAGES = f"""WITH {VALID_IMAGES}, {SAMPLES},
resized AS (
    SELECT samples.uri, (down.target * 32 + across.target) * 3 + channel AS place,
           sum(level * down.share * across.share) / 255 AS scaled
    FROM samples
    JOIN {interpolation_weights("height", 32)} AS down ON down.uri = samples.uri AND down.source = y
    JOIN {interpolation_weights("width", 32)} AS across ON across.uri = samples.uri AND across.source = x
    GROUP BY ALL)
SELECT uri, list(scaled::FLOAT ORDER BY place) AS scaled_pixels FROM resized GROUP BY uri"""
