"""Sheet-forming mechanics: robot forces, tool paths and comparisons across runs of a design."""
