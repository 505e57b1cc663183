"""Pure transformations that build the warehouse tables: staging, dimensions, facts and marts."""
