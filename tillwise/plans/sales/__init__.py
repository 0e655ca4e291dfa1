"""Sales: the order-line fact table and reports by month, category and product."""
