"""Jobs built from the operators: reports, checks, monitoring and the pipeline stages."""
