-- Each item's place in the product tree, and the sales of its subtree.
-- uses: newest_items, newest_documents, real_lines
WITH RECURSIVE links AS (
    SELECT c.tenant, c.item_id, c.parent_id
    FROM newest_items c JOIN newest_items p ON p.tenant = c.tenant AND p.item_id = c.parent_id
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.tenant, r.item_id, l.parent_id
    FROM reached r JOIN links l ON l.tenant = r.tenant AND l.item_id = r.parent_id
), acyclic AS (
    SELECT * FROM links ANTI JOIN (SELECT * FROM reached WHERE item_id = parent_id) USING (tenant, item_id)
), ancestry AS (
    SELECT tenant, item_id, item_id AS above, 0 AS distance FROM newest_items
    UNION ALL
    SELECT a.tenant, a.item_id, l.parent_id, distance + 1
    FROM ancestry a JOIN acyclic l ON l.tenant = a.tenant AND l.item_id = a.above
), sales AS (
    SELECT tenant, tenant || l.sales_item.item_ref AS item_id,
        sum(if(entity = 'CreditMemo', -l.amount, l.amount)) AS sold
    FROM real_lines
    WHERE entity IN ('Invoice', 'SalesReceipt', 'CreditMemo')
        AND doc_seq IN (SELECT doc_seq FROM newest_documents)
    GROUP BY ALL
), roots AS (
    SELECT tenant, item_id, arg_max(above, distance) AS root_id, max(distance) AS depth
    FROM ancestry GROUP BY ALL
), subtrees AS (
    SELECT tenant, above AS item_id, count(*) AS tree_items,
        coalesce(sum(sold) FILTER (distance = 0), 0)::DECIMAL(28, 2) AS own_sales,
        coalesce(sum(sold), 0)::DECIMAL(28, 2) AS tree_sales
    FROM ancestry LEFT JOIN sales USING (tenant, item_id) GROUP BY tenant, above
)
SELECT * FROM roots JOIN subtrees USING (tenant, item_id)
