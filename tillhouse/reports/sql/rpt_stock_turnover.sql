SELECT
    product_key, product_id, product_name, category, subcategory, store_key, store_id, store_name,
    date_key, full_date, sold_quantity, beginning_stock, ending_stock, stock_turnover_ratio,
    CASE
        WHEN stock_turnover_ratio IS NULL THEN 'No Turnover Data'
        WHEN stock_turnover_ratio = 0 THEN 'No Movement'
        ELSE if(stock_turnover_ratio < 1, 'Low Turnover', 'High Turnover')
    END AS turnover_category
FROM described_inventory
