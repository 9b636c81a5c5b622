"""Graph algorithms on edge tables: components, PageRank, shortest paths and communities."""
