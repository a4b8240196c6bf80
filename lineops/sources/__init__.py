"""Reading the warehouse tables, parsing staged CSV drops, and writing versioned tables."""
