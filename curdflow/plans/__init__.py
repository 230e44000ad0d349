"""Jobs: staging loads, the stored target, daily transforms and generators."""
