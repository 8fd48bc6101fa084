"""The live job: decode the topic stream, archive it, detect, count and serve."""
