"""File I/O for the three feeds, the warehouse and the CSV export."""
