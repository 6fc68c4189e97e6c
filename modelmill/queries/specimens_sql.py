"""DuckDB SQL equivalents of the specimen queries."""

REGRESSION_METRICS = """
WITH models AS (
    SELECT model_name, list((feature, category, CASE WHEN isfinite(weight) THEN weight ELSE 0 END)) AS terms
    FROM model_weights WHERE model_type = 'linear_reg' GROUP BY model_name),
errors AS (
    SELECT model_name, body_mass_g,
           body_mass_g - list_sum(list_transform(terms, lambda term: term[3] * CASE term[1]
               WHEN 'intercept' THEN 1
               WHEN 'bill_length_mm' THEN bill_length_mm
               WHEN 'bill_depth_mm' THEN bill_depth_mm
               WHEN 'flipper_length_mm' THEN flipper_length_mm
               WHEN 'body_mass_g' THEN body_mass_g
               WHEN 'island' THEN (island IS NOT DISTINCT FROM term[2])::INT
               WHEN 'sex' THEN (sex IS NOT DISTINCT FROM term[2])::INT
               ELSE 0 END)) AS miss
    FROM specimens, models
    WHERE isfinite(bill_length_mm) AND isfinite(bill_depth_mm)
      AND isfinite(flipper_length_mm) AND isfinite(body_mass_g))
SELECT model_name, count(*) AS examples,
       avg(abs(miss)) AS mean_absolute_error,
       avg(miss * miss) AS mean_squared_error,
       median(abs(miss)) AS median_absolute_error,
       1 - avg(miss * miss) / nullif(var_pop(body_mass_g), 0) AS r2_score,
       1 - var_pop(miss) / nullif(var_pop(body_mass_g), 0) AS explained_variance
FROM errors GROUP BY model_name"""
