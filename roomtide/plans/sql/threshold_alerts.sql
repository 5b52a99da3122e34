FROM {{raised_alerts of readings}}
