"""Jobs that export data in the formats that downstream systems and analysts need."""
