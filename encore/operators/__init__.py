"""DataFrame-in, DataFrame-out building blocks of the star load and its reports."""
