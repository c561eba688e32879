WITH {{main}}
SELECT decade, sum(npmi) AS npmi_sum FROM scores GROUP BY decade
