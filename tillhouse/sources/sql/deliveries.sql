-- Every delivery of every document, once.
SELECT 'orders' AS feed, * FROM orders_data
UNION SELECT 'products', * FROM products_data
UNION SELECT 'customers', * FROM customers_data
UNION SELECT 'employees', * FROM employees_data
UNION SELECT 'stores', * FROM stores_data
UNION SELECT 'suppliers', * FROM suppliers_data
UNION SELECT 'campaigns', * FROM campaigns_data
