"""Provider catalogs and catalog maintenance, composed from sources and operators."""
