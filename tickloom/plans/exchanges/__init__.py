"""Jobs for published lists that map exchange codes to groups."""
