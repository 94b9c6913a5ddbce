"""DataFrame transformations. None of them reads or writes user-supplied paths."""
