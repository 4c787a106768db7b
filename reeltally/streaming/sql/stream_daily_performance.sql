-- include: daily_performance
