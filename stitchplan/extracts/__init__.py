"""Extract the three planning inputs from ERP tables: stock, order lines and purchased supply."""
