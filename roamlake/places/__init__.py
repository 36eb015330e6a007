"""Location analytics: reports by zone and map cell, and maintenance of the city list."""
