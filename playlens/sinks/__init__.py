"""Writers: partition-scoped raw landing and gold table replacement."""
