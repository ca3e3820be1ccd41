"""Product relationships: audience overlap, association rules and the navigation graph."""
