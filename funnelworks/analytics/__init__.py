"""Reports built on the warehouse fact tables.

Each module defines its DataFrame transformations first, followed by the jobs that run them on a
source. `opportunities` always refers to the opportunity fact table with its `channel_group`.
"""
