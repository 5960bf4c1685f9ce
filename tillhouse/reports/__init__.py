"""Business reports on sales, customers and stock."""
