"""DataFrame-to-DataFrame operators of the listing and sold chains."""
