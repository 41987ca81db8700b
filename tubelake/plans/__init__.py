"""Reports, audits and analytics over the warehouse tables."""
