"""Growth rates and population shares by demographic group."""
