"""DataFrame -> DataFrame transformations of the medallion layers and the reports built on them."""
