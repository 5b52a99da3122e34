-- Each row once per alert rule, with the value that the rule looks at and whether it fires.
SELECT *, unnest([
           {alert_reason: 'temperature too high', checked: temperature, fires: temperature > 26},
           {alert_reason: 'temperature too low', checked: temperature, fires: temperature < 17},
           {alert_reason: 'co2 level too high', checked: co2::DOUBLE, fires: co2 > 1500},
           {alert_reason: 'humidity too low', checked: humidity, fires: humidity < 40},
           {alert_reason: 'humidity too high', checked: humidity, fires: humidity > 60}
       ], recursive := true)
FROM $source
