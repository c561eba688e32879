WITH {{main}}
SELECT w1, w2, count(*)::INTEGER AS n_decades, max(decade) AS last_decade, 10 * regr_slope(npmi, decade) AS slope,
  greatest(-1, least(1, regr_intercept(npmi, decade) + regr_slope(npmi, decade) * (max(decade) + 10))) AS next_npmi
FROM scores GROUP BY w1, w2 HAVING count(*) >= 5
