"""Output sinks: scratch storage, versioned tables, the warehouse and external databases."""
