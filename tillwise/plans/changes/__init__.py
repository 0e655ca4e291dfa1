"""Change data capture (CDC) jobs that update warehouse tables from the order and customer change feeds."""
