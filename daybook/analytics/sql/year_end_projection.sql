SELECT geonetwork_country, measure_name,
       sum(if(calendar_date <= DATE '2021-07-31', this_year, 0))::BIGINT AS year_to_date,
       sum(if(calendar_date <= DATE '2021-07-31', last_year, 0))::BIGINT AS year_to_date_ly,
       sum(if(calendar_date > DATE '2021-07-31', last_year, 0))::BIGINT AS remainder_ly,
       year_to_date + remainder_ly * year_to_date / nullif(year_to_date_ly, 0) AS projected_total
FROM ${headline_measures}
WHERE year(calendar_date) = 2021
GROUP BY geonetwork_country, measure_name
