"""Entity resolution: identify the customer ids that belong to the same person."""
