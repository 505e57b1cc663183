"""Table storage: the warehouse and the cluster's shared scratch directory."""
