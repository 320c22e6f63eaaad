SELECT week_start, s.format AS format_as_of, count(DISTINCT u.store_id) AS stores,
       count(*) AS store_hours, @total(footfall) AS total_footfall, @total(bills) AS total_bills,
       @money(revenue) AS total_revenue, sum(bills) / sum(footfall) AS conversion_rate
FROM usable_hours u
ASOF LEFT JOIN store_snapshots s ON u.store_id = s.store_id AND u.trade_date >= s.listed_on
GROUP BY ALL
