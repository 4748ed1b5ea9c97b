"""The arrivals domain: cleaning recipes, dimension and fact builders, reports."""
