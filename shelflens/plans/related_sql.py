"""SQL definitions of the non-iterative queries in :mod:`shelflens.plans.related`."""

RELATED_LINKS_SQL = """
WITH lists AS (
    SELECT asin, unnest(['also_bought', 'also_viewed', 'bought_together', 'buy_after_viewing']) AS link_type,
           unnest([related.also_bought, related.also_viewed, related.bought_together, related.buy_after_viewing])
               AS targets
    FROM books WHERE asin IS NOT NULL),
links AS (
    SELECT asin, link_type, target_asin, min(place)::INT AS first_place
    FROM (SELECT asin, link_type, unnest(targets) AS target_asin, generate_subscripts(targets, 1) AS place FROM lists)
    WHERE target_asin IS NOT NULL GROUP BY ALL)
SELECT *, EXISTS (FROM books WHERE books.asin = links.target_asin) AS target_known,
       EXISTS (FROM links back WHERE back.asin = links.target_asin AND back.target_asin = links.asin
                                 AND back.link_type = links.link_type) AS is_mutual
FROM links"""
