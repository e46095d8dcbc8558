"""DataFrame operators shared by the jobs. They stay exact and parallel under key skew."""
