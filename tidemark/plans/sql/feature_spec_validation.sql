-- Every feature setting, whether it passes the argument rules, and the first rule it breaks.
WITH r AS (
  SELECT spec_id, CASE
    WHEN kind NOT IN ('moving_average', 'ewma', 'rolling', 'returns', 'fill') THEN 'unknown_kind'
    WHEN kind = 'moving_average' AND NOT coalesce("window" > 0 AND min_samples > 0 AND min_samples <= "window", false)
      THEN 'bad_window'
    WHEN kind = 'ewma' AND NOT coalesce(decay IN ('alpha', 'span', 'half_life') AND isfinite(decay_value) AND CASE
        WHEN decay = 'alpha' THEN decay_value > 0 AND decay_value <= 1
        WHEN decay = 'span' THEN decay_value >= 1
        ELSE decay_value > 0 END, false) THEN 'bad_decay'
    WHEN kind = 'rolling' AND NOT coalesce("window" > 0 AND (min_samples IS NULL OR min_samples BETWEEN 1 AND "window"), false)
      THEN 'bad_window'
    WHEN kind = 'rolling' AND stats IS NOT NULL
      AND NOT coalesce(list_bool_and(list_transform(stats, lambda s: coalesce(s IN ('std', 'var'), false))), true)
      THEN 'bad_stats'
    WHEN kind = 'returns' AND NOT coalesce(len(return_types) > 0
      AND list_bool_and(list_transform(return_types, lambda s: coalesce(s IN ('percent', 'log'), false))), false)
      THEN 'bad_return_types'
    WHEN kind = 'fill' AND NOT coalesce(method IN ('ffill', 'bfill', 'linear', 'None', 'cubic_spline', 'b_spline',
      'Chebyshev', 'radial_basis_function'), false) THEN 'unknown_method'
  END AS reason
  FROM feature_specs
)
SELECT spec_id, reason IS NULL AS valid, reason FROM r
