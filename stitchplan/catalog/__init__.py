"""Material analyses based on the order lines and the catalog."""
