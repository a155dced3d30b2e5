"""Reports over the star schema and the curated zone.

Facts are pre-aggregated by their integer keys before dimensions are joined. Unless noted otherwise,
reports aggregate each category across marketplaces and exclude facts with null or unmatched keys.
"""
