"""Labelled sentences from which the private-data model learns.

Every name, number and address here is made up. Private data stand in brackets
after their kind; numbers outside brackets are harmless.
"""

EXAMPLES = """
Call me on [phone (212) 555-0147] after six.
You can reach the desk at [phone 415-555-0182] or by post.
Our office: [phone (305) 555 0119], open all week.
Text [phone 617 555 0163] if you are late.
For help dial [phone 800-555-0199] and wait.
Tel. [phone 020 7946 0958], ask for Ann.
Phone: [phone 0161 496 0341]
My new number is [phone 07700 900461] now.
From abroad dial [phone 0044 20 7946 0123] please.
Fax [phone 0049 30 5550 1234] or write to us.
Appelez le [phone 01 99 00 12 34] avant midi.
Mon portable est le [phone 06 39 98 45 67] merci.
Tél. [phone 02.61.91.23.45] pour réserver.
Contact au [phone 04 65 71 88 90], tous les jours.
Rufen Sie [phone 030 23125 118] an.
Telefon [phone 0221 4710 456] im Büro.
Handy: [phone 0171 3920099] oder per Post.
Llame al [phone 91 555 01 23] por la tarde.
Teléfono [phone 612-345-678] de Marta.
Mi móvil es [phone 655 010 203] gracias.
Write to [email jane.doe (at) example.com] for details.
Mail [email j.smith [at] mail.example.org] any time.
Contact [email info(at)example.net] today.
Send it to [email sales[at]example[dot]com] please.
Questions go to [email max.muster (at) example.de] only.
Schreiben Sie an [email kontakt(at)beispiel.example.de] bitte.
Écrivez à [email marie.dupont (at) exemple.example.fr] vite.
Escriba a [email ana.ruiz[at]ejemplo.example.es] hoy.
The server at [ip 2001:db8::ff00:42:8329] is down.
Traffic came from [ip 2001:db8:85a3::8a2e:370:7334] again.
Bloquez [ip fe80::1ff:fe23:4567:890a] maintenant.
Ping [ip 2001:db8:0:1:1:1:1:1] first.
Die Adresse [ip 2001:db8::1] antwortet nicht.
My card is [card 4111.1111.1111.1111] until May.
Charge [card 5500.0000.0000.0004] for it.
Carte [card 4012.8888.8888.1881] valable.
Bezahlt mit [card 3530.1113.3330.0000] gestern.
The meeting on 2024-03-15 starts at 10:30 sharp.
Born on 12/08/1975 in Ohio, moved in 1998.
It cost 1,250.00 dollars and 99 cents.
Version 4.0.2 fixes 17 bugs in 3 modules.
Am 12.03.2021 kamen 45 Gäste aus 7 Ländern.
Le 14 juillet 1789, page 212, ligne 8.
La tabla tiene 12 15 18 22 30 puntos.
Scores were 21 19 25 23 15 13 in the end.
The years 1914 1918 1939 1945 are in bold.
ISBN 978-3-16-148410-0 is out of print.
Order 20391847 was sent in 2 boxes.
Invoice 0048213377 is due on 30.06.2022.
Ticket 5927243074273351 is closed.
Numbers 2669109448945250 and 9807915762804490 are serials.
The ratio is 3:2, the time 23:59:59, the odds 10:1.
See pages 120-134 and 200-215 of volume 3.
Population 1 204 331 in 2011, 1 377 029 in 2021.
Revenue was 12 500 000 euros, up 3.5 % on 2019.
The token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" has expired.
Licensed under version 2.0 of the terms, section 4(a).
He lives (at least) near the sea, and writes.
They met at noon [at the latest] in town.
The dot on the map is red; look at it.
Rooms 101, 102 and 103 are on floor 1.
Add 250 g flour, 2 eggs and 100 ml milk.
Track 7 lasts 3:45, track 8 lasts 4:10.
The bus 42 leaves at 7.15, 7.45 and 8.15.
Coordinates 48.8566, 2.3522 mark the spot.
Chapter 3.2.1 covers tables 4 to 9.
Up 0.5 points to 7432.19 at the close.
A plain line without any numbers at all.
Une phrase simple, sans aucun chiffre, pour apprendre.
Ein einfacher Satz ohne Zahlen (nur Text) hilft auch.
Una frase sencilla sin números ayuda también.
The cat sat on the mat and looked out.
"Quoted words", dashes - and colons: nothing private here.
WARNING!! READ THE TERMS!! NOW!!
| one | two | three | 4 | 5 |
word### more%%% text&&& and*** noise$$$ 12%%%
http://www.example.com/page?id=12345 opens the site.
Use std::vector or a::b in the code; see main.py for it.
Der Preis liegt bei 19,99 Euro statt 24,99 Euro.
"""
