-- The sets of two to four products in at least three orders and one in 2,000.
WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
size AS (
    SELECT count(DISTINCT order_id) AS orders, greatest(3, orders / 2000) AS needed FROM members
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / (SELECT orders FROM size) AS alone FROM members
),
sets_1 AS (SELECT order_id, product_id AS a, alone AS by_chance FROM items),
sets_2 AS (
    SELECT order_id, a, product_id AS b, by_chance * alone AS by_chance,
        count(*) OVER (PARTITION BY a, product_id) AS n
    FROM sets_1 JOIN items USING (order_id)
    WHERE product_id > a
    QUALIFY count(*) OVER (PARTITION BY a, product_id) >= (SELECT needed FROM size)
),
sets_3 AS (
    SELECT order_id, a, b, product_id AS c, by_chance * alone AS by_chance,
        count(*) OVER (PARTITION BY a, b, product_id) AS n
    FROM sets_2 JOIN items USING (order_id)
    WHERE product_id > b
    QUALIFY count(*) OVER (PARTITION BY a, b, product_id) >= (SELECT needed FROM size)
),
sets_4 AS (
    SELECT order_id, a, b, c, product_id AS d, by_chance * alone AS by_chance,
        count(*) OVER (PARTITION BY a, b, c, product_id) AS n
    FROM sets_3 JOIN items USING (order_id)
    WHERE product_id > c
    QUALIFY count(*) OVER (PARTITION BY a, b, c, product_id) >= (SELECT needed FROM size)
)
SELECT DISTINCT
    a AS product_a, b AS product_b, c AS product_c, d AS product_d,
    list_count([a, b, c, d]) AS set_size,
    n AS order_count,
    n / (SELECT orders FROM size) AS support,
    n / (SELECT orders FROM size) / by_chance AS lift
FROM (FROM sets_2 UNION ALL BY NAME FROM sets_3 UNION ALL BY NAME FROM sets_4)
