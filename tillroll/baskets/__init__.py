"""Market basket analysis: product pair affinity, product families and centrality."""
