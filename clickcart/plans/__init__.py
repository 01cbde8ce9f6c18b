"""The reports, each a function from ``ShopTables`` to a DataFrame."""
