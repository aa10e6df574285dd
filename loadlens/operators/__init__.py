"""DataFrame-to-DataFrame operators over samples, host readings and builds."""
