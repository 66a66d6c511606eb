"""Reports and data marts, implemented as DataFrame transformations."""
