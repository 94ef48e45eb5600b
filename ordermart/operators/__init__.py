"""DataFrame-to-DataFrame operators: versions, time sequences, interval lookups and the star shapes."""
