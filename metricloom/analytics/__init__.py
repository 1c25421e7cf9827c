"""Analytics on fleet metrics and the impact of exporting them to a gateway."""
