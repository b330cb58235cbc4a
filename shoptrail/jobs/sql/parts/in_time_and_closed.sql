(watermark IS NULL OR window_end > watermark) AND window_end <= last_watermark
