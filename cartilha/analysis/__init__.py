"""DataFrame transformations for reporting on, auditing and analyzing the indicator."""
