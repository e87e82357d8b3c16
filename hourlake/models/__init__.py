"""Models trained on the ad log: request outcomes, hourly volume and floor prices."""
