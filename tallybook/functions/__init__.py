"""Column expressions for JSON, money and UTC time."""
