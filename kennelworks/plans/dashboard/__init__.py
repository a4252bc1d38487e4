"""The tables behind the dashboard's charts and lists."""
