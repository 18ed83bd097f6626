"""Jobs that compose operators: the model graph, refreshes and named-table writes."""
