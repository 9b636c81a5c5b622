"""DataFrame-to-DataFrame operators. Generic operators live here, with a subpackage per transport mode."""
