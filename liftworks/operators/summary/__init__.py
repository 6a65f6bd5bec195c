"""Build summary documents from results and read collections of them."""
